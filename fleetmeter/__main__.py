"""CLI entry point. Run ``python -m fleetmeter`` or pass this file to ``spark-submit``."""

from fleetmeter.cli import main

if __name__ == "__main__":
    main()
