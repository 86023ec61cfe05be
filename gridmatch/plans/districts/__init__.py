"""District jobs: partitioning, dissolving outlines, filling missing codes and redistricting."""
