"""Lazy DataFrame -> DataFrame operators on the public Spark API."""
