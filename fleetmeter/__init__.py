"""Usage tables and dashboards for fleets of serverless clusters, computed on Spark."""

__version__ = "0.1.0"
