"""DataFrame operators over flat turns and sessions."""
