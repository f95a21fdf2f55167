"""Reports over the state tables and landed documents."""
