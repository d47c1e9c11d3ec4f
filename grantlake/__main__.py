"""Entry point for ``python -m grantlake`` and spark-submit."""

from grantlake.cli import main

if __name__ == "__main__":
    main()
