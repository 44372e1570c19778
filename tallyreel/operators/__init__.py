"""General-purpose DataFrame operators that Spark lacks. None of them is specific to ratings."""
