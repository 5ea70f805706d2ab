"""General-purpose ``DataFrame -> DataFrame`` transformations.

Every operator assumes that keys may be heavily skewed, and its docstring explains
how it avoids processing all rows of a hot key in a single task.
"""
