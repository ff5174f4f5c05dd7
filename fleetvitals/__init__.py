"""Performance history, reports and diagnostics for fleets of database servers, on Apache Spark."""
