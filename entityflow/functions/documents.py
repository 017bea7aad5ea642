"""Column expressions over JSON documents of the linked catalogue API.

Bodies are parsed once with ``try_parse_json`` into a ``VARIANT``; fields are
then read with ``variant_get``. Unlike ``from_json`` this tells a missing key
(SQL null) from an explicit JSON ``null`` (``is_variant_null``), which decides
whether a detail document is rejected or merely has no tags or attributes.
All expressions are built-in, so no Python worker is involved.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F



@dataclass(frozen=True)
class DocumentFields:
    """The names of the fields that the API's documents use, for APIs that name them otherwise."""

    # Index documents: the list of groups, and each entry's name and link.
    groups: str = "results"
    group_name: str = "name"
    group_url: str = "url"
    # Group documents: the list of members, and each one's link.
    members: str = "members"
    member_url: str = "url"
    # Member documents: the list of variants, the default's flag, and the object that holds the detail link.
    variants: str = "variants"
    is_default: str = "is_default"
    variant_entity: str = "entity"
    detail_url: str = "url"
    # Detail documents: the key, the name, the tags and the attributes.
    id: str = "id"
    name: str = "name"
    tags: str = "types"
    tag: str = "type"
    tag_name: str = "name"
    attributes: str = "stats"
    attribute: str = "stat"
    attribute_name: str = "name"
    attribute_value: str = "base_stat"


FIELDS = DocumentFields()


def path(*names: str) -> str:
    """The path of a field inside nested objects, whatever characters their names hold."""
    return "$" + "".join(f'["{name}"]' if "'" in name else f"['{name}']" for name in names)


# JSON whitespace, which may precede the opening brace of an object.
_JSON_BLANKS = " \t\n\r"


def parse_document(body: Column) -> Column:
    """The body as a VARIANT when it is a JSON object, else null.

    The parser stops after the first value and ignores what follows it. The
    body is therefore parsed as the first of two elements of a list: text after
    the object then makes the list malformed or longer. The list is named once
    only, since Spark would parse the body anew for every mention.
    """
    opens_object = F.ltrim(body, F.lit(_JSON_BLANKS)).startswith("{")
    items = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), body, F.lit(",0]"))), "$", "array<variant>")
    whole = F.filter(F.array(F.when(opens_object, items)), lambda found: F.size(found) == 2)
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def field(doc: Column, at: str) -> Column:
    """The raw value at a path: SQL null when missing, variant null when JSON null."""
    return F.variant_get(doc, at, "variant")


def typed(doc: Column, at: str, type_name: str) -> Column:
    """The value at a path cast to ``type_name``; null when missing or not castable."""
    return F.try_variant_get(doc, at, type_name)


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def is_json_true(v: Column) -> Column:
    """True only for the JSON literal ``true`` (not ``1`` or ``"true"``)."""
    return F.coalesce((F.schema_of_variant(v) == "BOOLEAN") & F.try_variant_get(v, "$", "boolean"), F.lit(False))


def array_at(doc: Column, at: str) -> Column:
    """The array at a path as ``array<variant>``; null when missing or not an array."""
    return typed(doc, at, "array<variant>")


def _bad_list(doc: Column, at: str, inner: str) -> Column:
    """A list the detail rules reject: JSON null, not a list, or an element (or
    the element's ``inner`` object) null or not an object. A missing list is fine."""

    def bad_item(e: Column) -> Column:
        # The type of a missing value is null, that of a JSON null is VOID.
        inner_type = F.schema_of_variant(field(e, path(inner)))
        return ~is_object(e) | F.coalesce(~inner_type.startswith("OBJECT"), F.lit(False))

    # A JSON null is no array either.
    return field(doc, at).isNotNull() & F.coalesce(F.exists(array_at(doc, at), bad_item), F.lit(True))


def bad_types(doc: Column, fields: DocumentFields = FIELDS) -> Column:
    return _bad_list(doc, path(fields.tags), fields.tag)


def bad_stats(doc: Column, fields: DocumentFields = FIELDS) -> Column:
    return _bad_list(doc, path(fields.attributes), fields.attribute)


def joined_tags(doc: Column, sep: str = "/", fields: DocumentFields = FIELDS) -> Column:
    """Type names in order, null and '' dropped, joined by ``sep``; '' without types."""
    name = path(fields.tag, fields.tag_name)
    names = F.transform(array_at(doc, path(fields.tags)), lambda e: typed(e, name, "string"))
    kept = F.filter(names, lambda n: n.isNotNull() & (n != ""))
    return F.coalesce(F.array_join(kept, sep), F.lit(""))


def attribute_map(doc: Column, fields: DocumentFields = FIELDS) -> Column:
    """Attribute name to value, by default ``stat.name -> base_stat``, over the attribute list.

    A later entry with the same name replaces an earlier one; afterwards
    entries whose name or value is null are dropped, so a late null erases an
    earlier value. No list gives an empty map.
    """
    name, value = path(fields.attribute, fields.attribute_name), path(fields.attribute_value)
    items = F.coalesce(array_at(doc, path(fields.attributes)), F.array().cast("array<variant>"))
    entries = F.transform(
        items,
        lambda e, i: F.struct(
            typed(e, name, "string").alias("k"), typed(e, value, "bigint").alias("v"), i.alias("i")
        ),
    )

    def last_values(read: Column) -> Column:
        last = F.filter(
            read,
            lambda x: x["k"].isNotNull() & ~F.exists(read, lambda y: y["k"].eqNullSafe(x["k"]) & (y["i"] > x["i"])),
        )
        valued = F.filter(last, lambda x: x["v"].isNotNull())
        return F.map_from_entries(F.transform(valued, lambda x: F.struct(x["k"], x["v"])))

    # As the one element of a list, the entries are read from the document once, not for every comparison.
    return F.get(F.transform(F.array(entries), last_values), F.lit(0))


def entity_id(doc: Column, fields: DocumentFields = FIELDS) -> Column:
    """The id when it is a JSON integer; strings, booleans and fractions give null."""
    at = path(fields.id)
    return F.when(F.schema_of_variant(field(doc, at)) == "BIGINT", typed(doc, at, "bigint"))


def entity_name(doc: Column, fields: DocumentFields = FIELDS) -> Column:
    """The name when it is a JSON string, else null."""
    at = path(fields.name)
    return F.when(F.schema_of_variant(field(doc, at)) == "STRING", typed(doc, at, "string"))


def reject_reason(doc: Column, fields: DocumentFields = FIELDS) -> Column:
    """The first rule a detail document breaks, or null when it makes a record."""
    entity_id_value = entity_id(doc, fields)
    name = entity_name(doc, fields)
    return (
        F.when(bad_stats(doc, fields), "bad_stats")
        .when(bad_types(doc, fields), "bad_types")
        .when(entity_id_value.isNull() | (entity_id_value == 0), "bad_id")
        .when(name.isNull() | (name == ""), "bad_name")
    )
