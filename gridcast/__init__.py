"""Solar and wind generation analytics as Spark DataFrame jobs.

The package turns plant telemetry (SCADA), weather forecasts (NWP), stored
provider payloads, dispatch-board pages and the operational forecast store into
cleaned series, physics and time-series features, quantile forecasts, 96-block
dispatch schedules and fleet audits.  Every operator is a ``DataFrame ->
DataFrame`` function; ``gridcast.plans`` composes them into the named jobs.
"""

__all__ = ["session"]
