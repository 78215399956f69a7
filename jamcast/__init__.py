"""Road congestion analytics and short-term forecasting on Apache Spark."""
