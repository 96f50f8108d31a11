SELECT speaker, slug, speakers AS credit FROM credited JOIN talks USING (slug)
