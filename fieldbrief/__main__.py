"""Entry point for ``python -m fieldbrief``."""

from fieldbrief.cli import main

if __name__ == "__main__":
    main()
