"""Entry point for ``python -m pentaframe``."""

from pentaframe.cli import main

if __name__ == "__main__":
    main()
