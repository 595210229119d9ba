"""CLI entry point for ``python -m halfspace``."""

from halfspace.cli import main

if __name__ == "__main__":
    main()
