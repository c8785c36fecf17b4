"""Reports over the stored delay documents."""
