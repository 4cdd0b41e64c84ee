"""Read-only analyses of polls, events, the topic and the play table."""
