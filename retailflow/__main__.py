"""Entry point for `python -m retailflow` and for `spark-submit`."""

from retailflow.cli import main

if __name__ == "__main__":
    main()
