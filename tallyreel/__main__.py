"""CLI entry point for ``python -m tallyreel``."""

from tallyreel.cli import main

if __name__ == "__main__":
    main()
