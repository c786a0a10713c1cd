"""DataFrame-to-DataFrame transformations. They do not depend on table paths or write outputs."""
