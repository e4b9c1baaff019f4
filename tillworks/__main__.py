"""`python -m tillworks`: run a job from the command line."""

from tillworks.cli import main

main()
