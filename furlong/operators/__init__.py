"""DataFrame -> DataFrame operators of the racing workflow."""
