"""Simple, common queries on products, stores, customers and sales."""
