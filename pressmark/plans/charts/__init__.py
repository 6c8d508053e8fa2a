"""Charts and their JSON configs."""
