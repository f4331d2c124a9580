"""Jobs: operators wired to input tables, warehouse publishing and the batch run."""
