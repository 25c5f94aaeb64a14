"""CLI entry point for `python -m termloom` and `spark-submit`."""

from termloom.cli import main

if __name__ == "__main__":
    main()
