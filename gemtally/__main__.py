"""Entry point for ``python -m gemtally`` and ``spark-submit``."""

from gemtally.cli import main

if __name__ == "__main__":
    main()
