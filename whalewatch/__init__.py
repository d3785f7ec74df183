"""whalewatch: customer-value feature engineering and prediction on Spark.

Raw trading-app tables (accounts, app events, payments, trades, labels and a
volatility index) are cleaned, rolled up into related entities (signup-week
cohorts, users, daily behaviour), turned into readable features by deep
feature synthesis, and fed to MLlib random forests that predict each new
user's customer value. Every step is a function from DataFrames to
DataFrames, so a whole job stays one lazy Spark plan.
"""

__version__ = "0.1.0"
