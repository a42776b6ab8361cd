"""Session, bidding and audience analytics on app events."""
