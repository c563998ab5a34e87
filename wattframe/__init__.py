"""wattframe: Spark DataFrame operators for metered building energy and site weather.

The package turns raw meter exports, a building register, hourly site weather and two
message topics into learning tables, forecasts, site-day rollups and serving views.
Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so the same code runs on a laptop and on a large cluster.
"""

__all__ = ["config", "session"]
