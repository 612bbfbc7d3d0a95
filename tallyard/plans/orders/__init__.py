"""Reports on orders and their line items."""
