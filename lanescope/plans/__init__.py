"""The screening pipeline, from input tables through intermediate results to published reports."""
