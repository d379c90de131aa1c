"""Page layouts as data.

A profile names, for one shop layout, the selectors of every element the
catalogue reads: menu links and headings on home pages, product anchors on
listings, the product container and the field elements inside it. Adding a
shop with a known layout is a settings change; a new layout is a new
:class:`Profile` value.
"""

from __future__ import annotations

from dataclasses import dataclass

from .functions.nodes import Rule

# Query string a layout B listing URL gets so one request returns the whole listing.
LISTING_QUERY_B = "?sort=stock&image-size=small&image=model&offset=0&page-size=10000"

# Matched on the raw body of a layout B product page: an image URL, and the sizes array.
IMAGE_MARKER_B = r"'image': isDesktop \? '([^\n]+?)'"
SIZES_MARKER_B = "'sizes':"
IMAGES_KEPT_B = 5


@dataclass(frozen=True)
class Profile:
    name: str
    menu_link: Rule
    product_link: Rule
    container: Rule
    name_field: Rule
    description: Rule
    menu_heading: Rule | None = None
    color: Rule | None = None
    article: Rule | None = None
    swatch: Rule | None = None
    price: Rule | None = None
    script: Rule | None = None
    gallery_slot: Rule | None = None
    gallery_link: Rule | None = None
    size: Rule | None = None
    composition: Rule | None = None
    composition_line: Rule | None = None

    def rules(self) -> list[Rule]:
        return [r for r in vars(self).values() if isinstance(r, Rule)]


PROFILE_A = Profile(
    name="A",
    menu_link=Rule("a", ("_category-link",), ("href",)),
    product_link=Rule("a", ("_item", "item"), ("href",)),
    container=Rule("section", ("content-main",), equals=(("id", "main"),)),
    name_field=Rule("h1", ("product-name",)),
    color=Rule("span", ("_colorName",)),
    article=Rule("span", attrs=("data-qa-qualifier",)),
    description=Rule("p", ("description",)),
    script=Rule("script"),
    gallery_slot=Rule("div", ("media-wrap", "image-wrap")),
    gallery_link=Rule("a", attrs=("href",)),
    size=Rule("span", ("size-name",)),
)

PROFILE_B = Profile(
    name="B",
    menu_link=Rule("a", ("menu__sub-link",), ("href",)),
    menu_heading=Rule("button", ("menu__title-button",)),
    product_link=Rule("a", ("item-link",), ("href",)),
    container=Rule("div", ("module", "product-description", "sticky-wrapper")),
    name_field=Rule("h1", ("primary", "product-item-headline")),
    swatch=Rule("a", ("filter-option", "miniature", "active"), ("title",)),
    price=Rule("span", ("price-value",)),
    description=Rule("p", ("pdp-description-text",)),
    composition=Rule("li", ("article-composition", "pdp-description-list-item")),
    composition_line=Rule("li"),
)

PROFILES = {"A": PROFILE_A, "B": PROFILE_B}

# Text inside these tags is left out of a profile A product name.
NAME_MASK_TAGS = ("span",)


def element_tags() -> frozenset[str]:
    """Every tag some profile rule can match: the elements worth keeping per page."""
    return frozenset(r.tag for p in PROFILES.values() for r in p.rules())
