"""Jobs: compositions of sources and operators that produce the project's tables."""
