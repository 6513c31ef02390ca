"""Entry point for ``python -m gastally`` and for spark-submit."""

from gastally.cli import main

if __name__ == "__main__":
    main()
