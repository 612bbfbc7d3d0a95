"""Customer locations and supplier delivery coverage."""
