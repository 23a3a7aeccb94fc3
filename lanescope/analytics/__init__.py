"""Analytics built on the screening pipeline. Each module defines one topic's transformations, followed by its jobs."""
