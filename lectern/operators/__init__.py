"""DataFrame -> DataFrame operators of the talk catalog."""
