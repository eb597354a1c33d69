"""Reading and writing: input schemas, downloaded files, output folders and stored tables."""
