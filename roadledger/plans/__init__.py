"""Road incident queries, written as DataFrame transformations. They do not publish any output."""
