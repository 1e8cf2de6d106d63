"""Reading the input tables, labelled rows and stored posts, and writing results."""
