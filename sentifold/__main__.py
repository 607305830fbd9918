"""Entry point for ``python -m sentifold`` and for ``spark-submit``."""

from sentifold.cli import main

if __name__ == "__main__":
    main()
