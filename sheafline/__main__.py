"""Entry point for ``python -m sheafline`` and ``spark-submit``."""

from sheafline.cli import main

if __name__ == "__main__":
    main()
