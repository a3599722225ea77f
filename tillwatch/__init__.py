"""Find and explain fraud in card payments with Apache Spark."""
