"""Collocation mining from exact phrase counts stored in weighted acyclic automata."""
