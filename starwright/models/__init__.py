"""Models trained on the transaction tables using Spark. Each takes either a cutoff or a full table."""
