"""Writers whose output appears whole or not at all, and is never overwritten."""
