"""Reading sources and storing results: catalog tables, landing files, rescue, file sizing."""
