-- An expression: the cleaned form of the column description.
trim(regexp_replace(lower(coalesce(description, '')), '[^a-z0-9]+', ' ', 'g'))
