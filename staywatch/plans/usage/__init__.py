"""Usage analytics over activity reports and the user directory: who was online, when and for how long."""
