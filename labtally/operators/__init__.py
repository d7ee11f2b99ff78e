"""DataFrame transformations shared by the marts, reports and streams."""
