"""End-to-end jobs taking a session and a tables folder, and SQL restating their results."""
