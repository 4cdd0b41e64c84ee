"""CLI entry point. Run ``python -m playlog --help`` to list the commands."""

from playlog.cli import main

if __name__ == "__main__":
    main()
