"""DataFrame -> DataFrame operators of the reports and analyses."""
