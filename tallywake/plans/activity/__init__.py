"""Reports on app activity."""
