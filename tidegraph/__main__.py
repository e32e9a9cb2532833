"""Entry point for `python -m tidegraph` and for `spark-submit`."""

from tidegraph.cli import main

if __name__ == "__main__":
    main()
