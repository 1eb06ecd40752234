"""DataFrame -> DataFrame operators. None starts a session or triggers an action."""
