"""Entry point for ``python -m ludorec`` and ``spark-submit``."""

from ludorec.cli import main

if __name__ == "__main__":
    main()
