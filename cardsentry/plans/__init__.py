"""Jobs and one (spark, data_dir) function per query, with reference SQL."""
