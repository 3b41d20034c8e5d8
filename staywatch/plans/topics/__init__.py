"""Publishing to topics, consuming them and auditing their logs and consumer groups."""
