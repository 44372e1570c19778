"""Models fitted to the rating matrix. Fitting is eager and runs Spark jobs when called."""
