"""DataFrame-to-DataFrame operators. They read no external sources and write only scratch tables."""
