"""NumPy routines that Spark tasks apply to Arrow batches."""
