"""CLI entry point for ``python -m wardledger``."""

from wardledger.cli import main

if __name__ == "__main__":
    main()
