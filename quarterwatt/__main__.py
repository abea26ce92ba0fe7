"""Entry point for `python -m quarterwatt` and for spark-submit."""

from quarterwatt.cli import main

if __name__ == "__main__":
    main()
