"""Change history: metric revisions, region renames and ID changes."""
