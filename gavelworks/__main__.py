"""Entry point for ``python -m gavelworks`` and ``spark-submit``."""

from gavelworks.cli import main

if __name__ == "__main__":
    main()
