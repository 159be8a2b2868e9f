"""Writers for mart tables: full replace, partitioned layouts, partition refresh."""
