"""Single customer view: current address, household and profile."""
