"""Watch-next recommendations based on tags, text similarity and the site's related links."""
